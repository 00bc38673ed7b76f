SELECT DISTINCT channel AS source_medium FROM judged
