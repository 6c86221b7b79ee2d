"""DuckDB reference queries for the population jobs, independent of the Spark implementation."""

_DATA_ROWS_SUBQUERY = """(
    SELECT line_id, file_name, line_no, f[1] AS region_country_area,
           f[2] AS population_density_surface_area, f[3] AS year, f[4] AS series, f[5] AS value,
           f[6] AS footnotes, f[7] AS source
    FROM (
        SELECT *, [nullif(CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"')
                               ELSE raw END, '')
                   FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
                  AS f
        FROM population_lines
        WHERE line_no > 2
          AND regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),){7}')
    ))"""

REPAIRED_ROWS_SQL = f"""
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_index,
           * EXCLUDE (line_id, file_name, line_no)
    FROM {_DATA_ROWS_SUBQUERY}"""

RECORDS_SQL = f"""
    SELECT line_id AS id,
           * EXCLUDE (line_id, file_name, line_no) REPLACE (coalesce(footnotes, '') AS footnotes)
    FROM {_DATA_ROWS_SUBQUERY}"""

RENUMBERED_RECORDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS id,
           * EXCLUDE (line_id, file_name, line_no) REPLACE (coalesce(footnotes, '') AS footnotes)
    FROM {_DATA_ROWS_SUBQUERY}"""

SEARCH_PAGES_SQL = f"""
    WITH records AS ({RECORDS_SQL})
    SELECT 'by_series' AS search_name, row_number() OVER (ORDER BY id) AS position, * FROM records
    WHERE series ILIKE '%aged%(_)%' AND year = '2018' QUALIFY position <= 100
    UNION ALL
    SELECT 'by_region', row_number() OVER (ORDER BY id) AS position, * FROM records
    WHERE region_country_area ILIKE '%n_1%' AND series ILIKE '%RESIDENTS%'
    QUALIFY position BETWEEN 6 AND 1005
    UNION ALL
    SELECT 'everything', row_number() OVER (ORDER BY id) AS position, * FROM records
    QUALIFY position BETWEEN 201 AND 300"""

RECORD_LOOKUP_SQL = f"""
    SELECT record_id AS id, records.id IS NOT NULL AS found, records.* EXCLUDE (id)
    FROM (SELECT DISTINCT record_id FROM population_edits WHERE record_id IS NOT NULL)
    LEFT JOIN ({RECORDS_SQL}) records ON records.id = record_id"""

REMAINING_RECORDS_SQL = f"""
    SELECT * FROM ({RECORDS_SQL})
    WHERE (series ILIKE '%SHARE%(_)%' AND year = '2008') IS NOT TRUE
      AND (region_country_area ILIKE '%n0%') IS NOT TRUE"""

_REQUEST_OUTCOME_CTES = f"""
    records AS ({RECORDS_SQL}),
    parsed AS (
        SELECT *, json_type(doc, ['region_country_area', 'population_density_surface_area', 'year',
                                  'series', 'value', 'source', 'footnotes']) AS kinds
        FROM (
            SELECT DISTINCT edit_id, edit_kind, record_id,
                   CASE WHEN json_valid(body) THEN body END AS doc
            FROM population_edits
        )
    ), requests AS (
        SELECT *, coalesce(
            edit_kind = 'delete' OR json_type(doc) = 'OBJECT'
            AND len([k FOR k IN kinds IF k NOT IN ('VARCHAR', 'NULL')]) = 0
            AND (edit_kind = 'update'
                 OR edit_kind = 'create' AND len([k FOR k IN kinds[1:6] IF k = 'VARCHAR']) = 6),
            false) AS valid
        FROM parsed
    ), created AS (
        SELECT edit_id, doc,
               (SELECT coalesce(max(id), 0) FROM records) + row_number() OVER (ORDER BY edit_id)
                   AS id
        FROM requests WHERE valid AND edit_kind = 'create'
    ), reaching AS (
        SELECT * FROM requests r
        WHERE valid AND edit_kind <> 'create'
          AND (record_id IN (SELECT id FROM records)
               OR EXISTS (SELECT 1 FROM created c
                          WHERE c.id = r.record_id AND c.edit_id < r.edit_id))
    ), accepted AS (
        SELECT edit_id, doc, id, 'created' AS outcome FROM created
        UNION ALL
        SELECT edit_id, doc, record_id, edit_kind || 'd' FROM reaching r
        WHERE NOT EXISTS (SELECT 1 FROM reaching d WHERE d.edit_kind = 'delete'
                          AND d.record_id = r.record_id AND d.edit_id < r.edit_id)
    )"""

EDIT_OUTCOMES_SQL = f"""
    WITH {_REQUEST_OUTCOME_CTES}
    SELECT edit_id,
           coalesce(outcome, CASE WHEN valid THEN 'not_found' ELSE 'invalid' END) AS outcome,
           id AS affected_id
    FROM requests LEFT JOIN accepted USING (edit_id)"""

EDITED_RECORDS_WITH_LAST_EDIT_SQL = f"""
    WITH {_REQUEST_OUTCOME_CTES},
    writes AS (
        SELECT id, edit_id, field, json_extract_string(doc, field) AS content
        FROM (
            SELECT *, unnest(['region_country_area', 'population_density_surface_area', 'year',
                              'series', 'value', 'footnotes', 'source']) AS field
            FROM (SELECT id, NULL::BIGINT AS edit_id, to_json(records)::VARCHAR AS doc FROM records
                  UNION ALL SELECT id, edit_id, doc FROM accepted)
        )
        WHERE json_exists(doc, field)
          AND id NOT IN (SELECT id FROM accepted WHERE outcome = 'deleted')
        QUALIFY row_number() OVER (PARTITION BY id, field ORDER BY edit_id DESC NULLS LAST) = 1
    )
    SELECT id, max(content) FILTER (field = 'region_country_area') AS region_country_area,
           max(content) FILTER (field = 'population_density_surface_area')
               AS population_density_surface_area,
           max(content) FILTER (field = 'year') AS year,
           max(content) FILTER (field = 'series') AS series,
           max(content) FILTER (field = 'value') AS value,
           max(content) FILTER (field = 'footnotes') AS footnotes,
           max(content) FILTER (field = 'source') AS source,
           (SELECT max(edit_id) FROM accepted WHERE accepted.id = writes.id) AS last_edit_id
    FROM writes GROUP BY id"""

EDITED_RECORDS_SQL = (
    f"SELECT * EXCLUDE (last_edit_id) FROM ({EDITED_RECORDS_WITH_LAST_EDIT_SQL})"
)
