FROM ${fhv_etl} WHERE COLUMNS('_datetime$') IS NOT NULL
