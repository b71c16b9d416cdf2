-- needs: 
SELECT * FROM order_items
