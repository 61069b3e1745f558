WITH nodes AS (
    SELECT 3 - grouping(category) - grouping(subcategory) - grouping(brand) AS depth,
           category, subcategory, brand,
           coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit
    FROM {sales_wide}
    GROUP BY ROLLUP (category, subcategory, brand)
), labelled AS (
    SELECT *, [category, subcategory, brand][:depth] AS path
    FROM nodes WHERE list_count(path) = depth
)
SELECT n.* EXCLUDE (path), n.total_revenue / nullif(p.total_revenue, 0) AS share_of_parent
FROM labelled n JOIN labelled p ON n.depth > 0 AND p.path = n.path[:n.depth - 1]
