-- The demand gap, rounded last.
SELECT service, round(COLUMNS('.*pct.*')::DECIMAL(30, 9), 1)::DOUBLE AS '\0' FROM exact_demand_gap ORDER BY 1
