SELECT * FROM {quality_shape}
UNION ALL
SELECT * FROM {quality_nulls}
UNION ALL
SELECT * FROM {quality_negative_revenue}
UNION ALL
SELECT * FROM {quality_nonpositive_quantity}
