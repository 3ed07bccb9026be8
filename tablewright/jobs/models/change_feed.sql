SELECT change_id, batch_no, id, status, shipping.carrier AS carrier FROM order_updates
