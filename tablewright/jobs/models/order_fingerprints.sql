SELECT id, md5(id::VARCHAR) AS id_hash, md5(order_date::VARCHAR) AS date_hash, md5(note) AS note_hash,
       md5(concat(store_code, '|', receipt_no)) AS receipt_key
FROM raw_orders
