SELECT row_number() OVER (ORDER BY latest_day DESC, day_revenue DESC, region) AS position, *
FROM (
    SELECT region, latest_day, (sum(orders) FILTER (sale_date = latest_day))::BIGINT AS day_orders,
        round(sum(amount) FILTER (sale_date = latest_day), 2)::DOUBLE AS day_revenue,
        round(sum(amount) FILTER (month = strftime(latest_day, '%Y-%m')), 2)::DOUBLE
            AS month_revenue
    FROM (SELECT *, max(sale_date) OVER (PARTITION BY region) AS latest_day FROM valid_sales)
    GROUP BY region, latest_day
)
