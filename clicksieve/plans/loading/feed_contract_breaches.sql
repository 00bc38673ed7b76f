SELECT * FROM breaches
