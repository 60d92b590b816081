-- Every district row as stored.
SELECT * FROM districts
