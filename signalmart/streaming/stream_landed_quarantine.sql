-- needs: landed_rejects
SELECT * FROM landed_rejects
