"""DuckDB SQL equivalents of the climate summary jobs."""

from lakeferry.plans.shared_sql import DAILY_MEANS, DATED

MONTHLY_CLIMATE = f"""
WITH {DATED}
SELECT station, date_trunc('month', day)::DATE AS month, count(DISTINCT day) AS day_count,
       avg(tavg) FILTER (tavg BETWEEN -90 AND 60) AS tavg_mean,
       min(tmin) FILTER (tmin BETWEEN -90 AND 60) AS tmin_low,
       max(tmax) FILTER (tmax BETWEEN -90 AND 60) AS tmax_high,
       sum(prcp) FILTER (prcp BETWEEN 0 AND 2000) AS prcp_sum
FROM (SELECT DISTINCT * FROM dated) GROUP BY 1, 2
"""

CALENDAR_GAPS = f"""
WITH {DATED}
SELECT station, day + 1 AS gap_start, next_day - 1 AS gap_end,
       (next_day - day - 1)::INT AS missing_days
FROM (SELECT station, day, lead(day) OVER (PARTITION BY station ORDER BY day) AS next_day
      FROM dated)
WHERE next_day - day > 1
"""

DAILY_GAP_FILL = f"""
WITH {DAILY_MEANS},
calendar AS (
    SELECT station, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY station
)
SELECT c.station, c.day,
       a.tavg + if(a.day = c.day, 0, (b.tavg - a.tavg) * (c.day - a.day) / (b.day - a.day)) AS tavg,
       a.day <> c.day AS filled
FROM calendar c
ASOF JOIN daily a ON a.station = c.station AND a.day <= c.day
ASOF JOIN daily b ON b.station = c.station AND b.day >= c.day
"""

TEMPERATURE_ANOMALIES = f"""
WITH {DAILY_MEANS}
SELECT station, day, tavg, avg(tavg) OVER recent AS mean_30d, count(*) OVER recent AS days_30d,
       avg(tavg) OVER (PARTITION BY station, month(day)) AS month_normal,
       tavg - month_normal AS anomaly
FROM daily
WINDOW recent AS (
    PARTITION BY station ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

DRY_SPELLS = f"""
WITH {DATED},
dry AS (
    SELECT station, day FROM dated WHERE prcp BETWEEN 0 AND 2000
    GROUP BY ALL HAVING bool_and(prcp = 0)
),
spells AS (
    SELECT station, min(day) AS spell_start, max(day) AS spell_end, count(*)::INT AS spell_days
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY station ORDER BY day))::INT AS run
          FROM dry)
    GROUP BY station, run
)
SELECT *, count(*) OVER (PARTITION BY station) AS spell_count FROM spells
QUALIFY row_number() OVER (PARTITION BY station ORDER BY spell_days DESC, spell_start) = 1
"""

HOTTEST_DAYS = f"""
WITH {DATED}
SELECT station, (row_number() OVER (PARTITION BY station ORDER BY tmax DESC, day))::INT AS place,
       day, tmax
FROM (SELECT station, day, max(tmax) AS tmax FROM dated WHERE tmax BETWEEN -90 AND 60 GROUP BY ALL)
QUALIFY place <= 10
"""
