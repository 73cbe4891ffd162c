-- Holds while there are no more members than the cap; beyond it any million of them will do.
SELECT * REPLACE (nullif(gender, '') AS gender) FROM members LIMIT 1000000
