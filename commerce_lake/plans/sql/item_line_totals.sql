-- Every raw order line with quantity x unit_price and whether it equals the stored total.
SELECT item_id, _ingested_at, quantity, unit_price, line_total,
       TRY_CAST(quantity * unit_price AS DECIMAL(12,2)) AS computed_total,
       TRY_CAST(quantity * unit_price AS DECIMAL(12,2)) = line_total AS total_matches
FROM shop_order_items
