-- The three regulator formats in one layout.
SELECT * FROM unified
