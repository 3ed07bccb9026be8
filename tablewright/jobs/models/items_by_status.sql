SELECT user_id,
       sum(if(status = 'placed', item_count, 0))::BIGINT AS placed_items,
       sum(if(status = 'shipped', item_count, 0))::BIGINT AS shipped_items,
       sum(if(status = 'completed', item_count, 0))::BIGINT AS completed_items,
       sum(if(status = 'return_pending', item_count, 0))::BIGINT AS return_pending_items,
       sum(if(status = 'returned', item_count, 0))::BIGINT AS returned_items
FROM raw_orders GROUP BY user_id
