-- A full copy of the landing quote table.
SELECT * FROM quotes
