SELECT * FROM master
