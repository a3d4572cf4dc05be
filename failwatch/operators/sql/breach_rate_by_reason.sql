-- Breach rate per reason with its band and the overall rate.
SELECT fail_reason, CAST(sum(slo_breach) AS BIGINT) AS breaches, count(*) AS records,
       CAST(100.0 AS DOUBLE) * sum(slo_breach) / count(*) AS breach_pct,
       CASE WHEN CAST(100.0 AS DOUBLE) * sum(slo_breach) / count(*) > 8 THEN 'high'
            WHEN CAST(100.0 AS DOUBLE) * sum(slo_breach) / count(*) > 5 THEN 'elevated' ELSE 'normal' END AS band,
       CAST(100.0 AS DOUBLE) * sum(sum(slo_breach)) OVER () / sum(count(*)) OVER () AS overall_breach_pct
FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c GROUP BY fail_reason
