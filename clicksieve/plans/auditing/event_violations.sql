SELECT id, check_name, severity FROM offences JOIN checks USING (check_name)
