SELECT date_id, year(date_id)::INT AS cal_year, month(date_id)::INT AS cal_month, day(date_id)::INT AS cal_day,
       rpad(dayname(date_id), 9, ' ') AS day_name,
       isodow(date_id) > 5 AS is_weekend,
       (SELECT count(*) FROM port_calls WHERE zone_code <> 'OPEN_SEA' AND arrival::DATE = date_id) AS arrivals,
       (SELECT count(*) FROM port_calls WHERE zone_code <> 'OPEN_SEA' AND departure::DATE = date_id) AS departures
FROM (SELECT DATE '2024-01-01' + day_no::INT AS date_id FROM range(1096) AS calendar (day_no))
