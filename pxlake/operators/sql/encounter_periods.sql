SELECT d.res_id, d.sp_value_low AS start_ts, d.sp_value_high AS end_ts
FROM hfj_spidx_date d
WHERE d.sp_name = 'date' AND d.res_id IN (SELECT res_id FROM hfj_resource WHERE res_type = 'Encounter')
