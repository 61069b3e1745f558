SELECT 1 AS position, 'Resumen Ejecutivo' AS sheet, 9 AS row_count, total_revenue
FROM {kpi_overview}
UNION ALL
SELECT 2, 'Tendencia Mensual', count(*), coalesce(sum(total_revenue), 0) FROM {sales_by_month}
UNION ALL
SELECT 3, 'Comparativa Anual', count(*), coalesce(sum(total_revenue), 0) FROM {sales_by_year}
UNION ALL
SELECT 4, 'Top Productos', count(*), coalesce(sum(total_revenue), 0) FROM {top_products}
UNION ALL
SELECT 5, 'Top Vendedores', count(*), coalesce(sum(total_revenue), 0) FROM {top_sellers}
UNION ALL
SELECT 6, 'Top Clientes', count(*), coalesce(sum(total_revenue), 0) FROM {top_customers}
UNION ALL
SELECT 7, 'Ventas por Región', count(*), coalesce(sum(total_revenue), 0) FROM {sales_by_region}
UNION ALL
SELECT 8, 'Ventas por Categoría', count(*), coalesce(sum(total_revenue), 0) FROM {sales_by_category}
UNION ALL
SELECT 9, 'Ventas por Segmento', count(*), coalesce(sum(total_revenue), 0) FROM {sales_by_segment}
