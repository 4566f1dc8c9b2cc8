SELECT entry_id, (place - 1)::INT AS stream_index,
       reference_designator || '-' || offer.method || '-' || offer.stream AS table_name,
       reference_designator, platform_code, mooring_code, instrument_code,
       offer.method AS method, offer.stream AS stream,
       @iso(offer.begin_time) AS begin_time, @iso(offer.end_time) AS end_time,
       offer.row_count AS row_count
FROM (SELECT *, unnest(streams) AS offer, generate_subscripts(streams, 1) AS place FROM instruments)
WHERE offer.stream IS NOT NULL AND offer.method IS NOT NULL
