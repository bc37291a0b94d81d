SELECT email, order_id, order_date, quantity, price FROM order_lines
