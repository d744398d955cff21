-- needs: landing
SELECT * FROM store_loaded
