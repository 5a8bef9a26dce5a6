SELECT o.order_id, o.currency_code, o.revenue,
       CASE WHEN o.currency_code = 'rub' THEN o.revenue
            WHEN o.currency_code = 'kzt' AND r.curs IS NOT NULL THEN o.revenue / r.nominal * r.curs END AS revenue_rub,
       (o.currency_code = 'rub' OR r.cdx IS NOT NULL) AS rate_found
FROM ticket_orders o
LEFT JOIN currency_rates r ON r.data = o.created_dt_msk AND r.cdx = o.currency_code
