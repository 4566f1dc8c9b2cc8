-- Scalar expressions that the statements share.

-- Parquet statistics leave NaN out, and DuckDB would settle these tests by the statistics alone.
-- nextafter(x, x) is x without them.
@valid(time) := coalesce(nextafter($time, $time) BETWEEN 0 AND 1e10, false);

@stamp(time) :=
    CASE WHEN nextafter($time, $time) BETWEEN 0 AND 1e10 THEN make_timestamp(
        (floor($time)::BIGINT - 2208988800) * 1000000 + round(($time - floor($time)) * 1e6)::BIGINT
    ) END;

@usable(value) := coalesce(isfinite(nextafter($value, $value)) AND $value <> -9999999, false);

@range_flag(value, low, high) :=
    CASE WHEN $value IS NULL OR NOT isfinite(nextafter($value, $value)) OR $value = -9999999 THEN 9
         WHEN $value < $low OR $value > $high THEN 4
         ELSE 1 END;

@iso(text) :=
    CASE WHEN NOT starts_with($text, '0000') AND regexp_full_match(
        $text,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?'
        || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
    )
    THEN try_cast(regexp_extract($text, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP) - coalesce(
        try_cast(
            ltrim(nullif(regexp_extract($text, '[+-]\d\d:\d\d$'), ''), '+') || ':00' AS INTERVAL
        ),
        INTERVAL 0 SECOND
    ) END;

@compact(text) :=
    CASE WHEN NOT starts_with($text, '0000')
        AND regexp_full_match($text, '\d{8}T([01]\d|2[0-3])([0-5]\d){2}(\.\d+)?')
    THEN try_strptime(left($text, 15), '%Y%m%dT%H%M%S')
        + to_microseconds(rpad(substr($text, 17), 6, '0')::BIGINT) END;

@decimal(text) :=
    CASE WHEN regexp_full_match($text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    THEN $text::DOUBLE END;

@bytes(size, units) :=
    CASE WHEN isfinite(nextafter($size, $size)) THEN $size * CASE $units
        WHEN 'bytes' THEN 1 WHEN 'Kbytes' THEN 1024
        WHEN 'Mbytes' THEN 1048576 WHEN 'Gbytes' THEN 1073741824
    END END;

@size_text(size) :=
    CASE WHEN $size < 1024 THEN printf('%.1f bytes', $size::DOUBLE)
         WHEN $size < 1024 ** 2 THEN printf('%.1f KB', $size / 1024)
         WHEN $size < 1024 ** 3 THEN printf('%.1f MB', $size / 1024 ** 2)
         WHEN $size < 1024 ** 4 THEN printf('%.1f GB', $size / 1024 ** 3)
         ELSE printf('%.1f TB', $size / 1024 ** 4) END;

@family(designator) :=
    nullif(regexp_extract(
        string_split($designator, '-')[4],
        'MOP|HYDGN0|VEL3D|ADCP|FLOBN|ZPLS|BOTPT|HYDBB|OBSBB|METBK|CTD|TMPSF|CAMHD|CAM|FDCHP|DO|ENG|'
        || 'FL|HPIES|THSPH|RASFL|TRHPH|HYDLF|MASSP|NUTNR|OSMOI|PPSDN|PCO2A|PCO2W|PARAD|PRESF|'
        || 'PHSEN|OBSSP|VELPT|SPKIR|OPTAA|WAVSS|PREST|COVIS|AOA|SCT|SCP|D1000'
    ), '');

@has_hole(axis) := coalesce(len(list_filter($axis, lambda c: c IS NULL OR isnan(c))) > 0, false);

@aligned(bin, beam, axis) :=
    CASE WHEN $bin IS NULL OR $beam IS NULL OR $axis IS NULL OR len($bin) <> len($beam) THEN NULL
         WHEN len($bin) = len($axis) THEN $beam
         ELSE list_transform(
             $axis, lambda c: CASE WHEN NOT isnan(c) THEN $beam[list_position($bin, c)] END
         ) END;

@document(text, top) :=
    CASE WHEN json_valid($text) THEN CASE WHEN json_type($text) = $top THEN $text::JSON END END;

@object(json, path) :=
    CASE WHEN json_type($json, $path) = 'OBJECT' THEN json_extract($json, $path) END;

@elements(json, path) :=
    CASE WHEN json_type($json, $path) = 'ARRAY'
    THEN json_extract(json_extract($json, $path), '$[*]') END;

@text(json, path) :=
    CASE WHEN json_type($json, $path) = 'VARCHAR' THEN json_extract_string($json, $path) END;

@texts(json, path) :=
    CASE WHEN json_type($json, $path) = 'ARRAY' THEN list_transform(
        json_extract(json_extract($json, $path), '$[*]'),
        lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END
    ) END;

@integer(json, path) :=
    CASE WHEN json_type($json, $path) IN ('BIGINT', 'UBIGINT')
    THEN try_cast(json_extract_string($json, $path) AS BIGINT) END;

@number(json, path) :=
    CASE WHEN json_type($json, $path) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN json_extract_string($json, $path)::DOUBLE END;

@boolean(json, path) :=
    CASE WHEN json_type($json, $path) = 'BOOLEAN'
    THEN json_extract_string($json, $path) = 'true' END;

@attribute(json, path) :=
    CASE WHEN json_type($json, $path) = 'ARRAY'
    THEN coalesce(array_to_string(json_extract_string(json_extract($json, $path), '$[*]'), ','), '')
    ELSE json_extract_string($json, $path) END;
