-- needs: landing
SELECT * FROM emp_loaded
