-- needs: scores
SELECT * FROM scores
