SELECT l_shipdate::DATE AS date, l_suppkey::VARCHAR AS store_id, l_partkey::VARCHAR AS sku_id,
       l_quantity AS quantity, l_extendedprice AS amount, l_discount AS discount
FROM lineitem
