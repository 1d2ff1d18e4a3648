-- needs: position_sizing
SELECT * FROM position_sizing WHERE sizing_caveat <> 'OK'
