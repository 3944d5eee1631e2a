SELECT DISTINCT arrival_time::DATE AS calendar_date, hour(arrival_time)::INT AS hour_of_day,
       strftime(arrival_time, '%p') AS half_day, month(arrival_time)::INT AS month_num,
       quarter(arrival_time)::INT AS quarter_num
FROM ${subway_stop_events} WHERE arrival_time IS NOT NULL
