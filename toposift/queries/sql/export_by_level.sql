SELECT administrative_level || '_Divisions' AS table_name, *
FROM master WHERE administrative_level IN ('ADM1', 'ADM2', 'ADM3', 'ADM4', 'ADMD')
