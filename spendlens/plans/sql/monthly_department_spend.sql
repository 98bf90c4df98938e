-- Monthly spend per department name with each department's share of the month.
-- Parameters: txns_table, employees_table, departments_table (table names),
-- from_date and to_date (dates; from_date <= txn_date < to_date).
-- Spend is summed per employee and month before the dimension joins.
WITH per_employee AS (
  SELECT employee_id, trunc(txn_date, 'MM') AS month, SUM(amount) AS spend
  FROM IDENTIFIER(:txns_table)
  WHERE txn_date >= :from_date AND txn_date < :to_date AND employee_id IS NOT NULL
  GROUP BY employee_id, trunc(txn_date, 'MM')
),
monthly AS (
  SELECT p.month, d.department_name, ROUND(SUM(p.spend), 2) AS total_spend
  FROM per_employee p
  JOIN IDENTIFIER(:employees_table) e ON p.employee_id = e.employee_id
  JOIN IDENTIFIER(:departments_table) d ON e.department_id = d.department_id
  GROUP BY p.month, d.department_name
),
shared AS (
  SELECT *, SUM(total_spend) OVER (PARTITION BY month) AS month_total FROM monthly
)
SELECT
  month,
  department_name,
  CAST(total_spend AS DOUBLE) AS total_spend,
  CASE WHEN month_total IS NULL OR month_total = 0 OR total_spend IS NULL THEN NULL
       ELSE CAST(CASE WHEN (total_spend < 0) <> (month_total < 0) THEN -1 ELSE 1 END
                 * ((ABS(total_spend) * 20000 + ABS(month_total)) DIV (ABS(month_total) * 2)) AS DOUBLE) / 100
  END AS share_pct
FROM shared
