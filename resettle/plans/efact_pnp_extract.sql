-- Format-2 definitive rows in CLP, each distinct row once.
SELECT DISTINCT * FROM pnp_rows
