SELECT column_name, total - present AS missing_count,
       (round_even(10000 * missing_count / total, 0)::BIGINT * 0.01)::DECIMAL(5, 2) AS missing_pct
FROM (SELECT count(*) AS total, count(COLUMNS(* EXCLUDE (journey_line, wait_line, speed_line, service_line)))
      FROM ${bus_facts_merge})
UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (total)))) WHERE present < total
