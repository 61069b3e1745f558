SELECT unnest(range(1, 10)) AS position,
       unnest(['Ventas Totales', 'Ganancia Total', 'Costo Total', 'Margen Promedio (%)',
               'Ticket Promedio', 'Unidades Vendidas', 'Total Transacciones', 'Clientes Únicos',
               'Productos Vendidos']) AS kpi,
       unnest([total_revenue, total_profit, total_cost, avg_margin_pct, avg_ticket, units,
               transactions, unique_customers, products_sold]::DECIMAL(22,2)[]) AS value
FROM {kpi_overview}
