SELECT shipment_id, order_id, ship_date, estimated_delivery, trim(shipping_method, ' ') AS shipping_method,
       trim(status, ' ') AS status, CASE WHEN shipping_cost >= 0 THEN shipping_cost END AS shipping_cost,
       trim(destination_region, ' ') AS destination_region, trim(destination_country, ' ') AS destination_country,
       trim(carrier, ' ') AS carrier, CAST(date_diff('day', ship_date, estimated_delivery) AS INTEGER) AS estimated_delivery_days
FROM logistics_and_shipping WHERE shipment_id IS NOT NULL AND ship_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY ship_date DESC, order_id ASC NULLS LAST,
    estimated_delivery ASC NULLS LAST, shipping_method ASC NULLS LAST, status ASC NULLS LAST,
    shipping_cost ASC NULLS LAST, destination_region ASC NULLS LAST, destination_country ASC NULLS LAST,
    carrier ASC NULLS LAST) = 1
