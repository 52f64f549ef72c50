SELECT * EXCLUDE (is_below_reorder_point, is_stockout, _updated_at)
FROM fct_inventory
