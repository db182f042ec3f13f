-- Client months that differ between two versions of the monthly KPI summary (DuckDB).
-- Reads the versions as published_kpis and refreshed_kpis.
SELECT coalesce(o.client_name, n.client_name) AS client_name, coalesce(o.year, n.year) AS year, coalesce(o.month, n.month) AS month,
       CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.total_revenue AS old_revenue, n.total_revenue AS new_revenue,
       coalesce(n.total_revenue, 0) - coalesce(o.total_revenue, 0) AS revenue_change,
       o.total_profit AS old_profit, n.total_profit AS new_profit, o.total_orders AS old_orders, n.total_orders AS new_orders,
       o.completed_orders AS old_completed_orders, n.completed_orders AS new_completed_orders
FROM published_kpis o FULL JOIN refreshed_kpis n
  ON o.client_name IS NOT DISTINCT FROM n.client_name AND o.year = n.year AND o.month = n.month
WHERE (o.total_revenue, o.total_profit, o.total_orders, o.completed_orders)
      IS DISTINCT FROM (n.total_revenue, n.total_profit, n.total_orders, n.completed_orders)
   OR o.year IS NULL OR n.year IS NULL
