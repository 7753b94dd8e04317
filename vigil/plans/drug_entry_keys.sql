-- Best normalized name key of every drug entry of every distinct archived report.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY landed_at DESC) AS rk FROM reports
), one AS (
    SELECT * FROM ranked WHERE rk = 1
), entries AS (
    SELECT one.*,
           list_transform(coalesce(patient.drug, []), lambda d: {
               'is_suspect': coalesce(regexp_replace(d.drugcharacterization, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') = '1', false),
               'is_concomitant': coalesce(regexp_replace(d.drugcharacterization, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') = '2', false),
               'route': d.drugadministrationroute,
               'candidate': coalesce(d.openfda.generic_name[1], d.openfda.brand_name[1], d.openfda.substance_name[1], CASE WHEN regexp_replace(d.medicinalproduct, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') <> '' THEN d.medicinalproduct END),
               'drug_key': regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_extract(upper(replace(regexp_replace(coalesce(d.openfda.generic_name[1], d.openfda.brand_name[1], d.openfda.substance_name[1], CASE WHEN regexp_replace(d.medicinalproduct, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') <> '' THEN d.medicinalproduct END), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), 'ß', 'SS')), '^[^-/()]*'), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '\b\p{Nd}+[\s\x{0B}\x{85}\pZ]*(MG|ML|MCG|G|UNITS?|%)\b', '', 'gi'), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[\s\x{0B}\x{85}\pZ]+', ' ', 'g')
           }) AS e
    FROM one
), keyed AS (
    SELECT *,
           list_filter(e, lambda x: x.is_suspect) AS suspects,
           list_transform(CASE WHEN len(list_filter(e, lambda x: x.is_suspect)) > 0
                               THEN list_filter(e, lambda x: x.is_suspect) ELSE e END, lambda x: x.drug_key) AS cand_keys
    FROM entries
), reports_keys AS (
    SELECT *,
           list_filter(cand_keys, lambda k, i: k IS NOT NULL AND k <> '' AND list_position(cand_keys, k) = i) AS drug_keys
    FROM keyed
)
, flat AS (
    SELECT report_id, unnest(e) AS x, unnest(generate_series(0, len(e) - 1)) AS pos FROM reports_keys
)
SELECT report_id::BIGINT AS report_id, pos::INT AS drug_position, x.is_suspect AS is_suspect, x.drug_key AS drug_key
FROM flat
