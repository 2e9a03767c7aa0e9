-- Format-3 definitive rows decoded through the dictionary, each distinct row once.
SELECT DISTINCT * FROM coded_rows
