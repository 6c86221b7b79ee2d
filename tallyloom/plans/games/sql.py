"""DuckDB reference queries for the game features, independent of the Spark implementation."""

_NUMBER_PATTERN = r"'^ *([+-]?(?:\d+\.?\d*|\.\d+)) *$'"

USABLE_LISTINGS_SQL = f"""
    SELECT *, CASE WHEN source_file = 'train'
                   THEN TRY_CAST(regexp_extract(average_user_rating, {_NUMBER_PATTERN}, 1) AS DOUBLE)
              END AS target
    FROM game_listings WHERE source_file = 'test' OR target IS NOT NULL"""

MISSING_VALUES_SQL = f"""
    SELECT column_name, row_count, row_count - filled AS null_count FROM (
        SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (unnamed_18)))
        FROM ({USABLE_LISTINGS_SQL}) WHERE source_file = 'train'
    ) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))"""

LABEL_CODES_SQL = f"""
    SELECT column_name, label_value,
           row_number() OVER (PARTITION BY column_name ORDER BY label_value) - 1 AS code,
           count(target) AS train_count, count(*) - count(target) AS test_count
    FROM (
        SELECT target, unnest(['primary_genre', 'developer']) AS column_name,
               unnest([coalesce(primary_genre, 'nan'), coalesce(developer, 'nan')]) AS label_value
        FROM ({USABLE_LISTINGS_SQL})
    ) GROUP BY column_name, label_value"""

NUMERIC_FEATURES_SQL = rf"""
    WITH parsed AS (
        SELECT *, TRY_CAST(regexp_extract(price, {_NUMBER_PATTERN}, 1) AS DOUBLE) AS cost,
               CASE WHEN isfinite(user_rating_count) AND user_rating_count > -1
                    THEN ln(1 + user_rating_count) END AS votes,
               TRY_CAST(regexp_extract(replace(age_rating, '+', ''), {_NUMBER_PATTERN}, 1) AS DOUBLE)
                   AS years,
               [TRY_CAST(regexp_extract(piece, {_NUMBER_PATTERN}, 1) AS DOUBLE)
                FOR piece IN string_split(nullif(in_app_purchases, ''), ',')] AS extras,
               CASE WHEN extras IS NULL THEN 0 WHEN list_count(extras) = len(extras)
                    THEN list_avg(extras) END AS extra,
               CASE WHEN isfinite(size_bytes) THEN size_bytes / 1048576 END AS size,
               [try_strptime(regexp_extract(day, '^\d\d?/\d\d?/\d{{4}}$'), '%d/%m/%Y')::DATE
                FOR day IN [original_release_date, current_version_release_date]] AS releases,
               (releases[2] - releases[1])::DOUBLE AS span
        FROM ({USABLE_LISTINGS_SQL})
    ), training AS (SELECT * FROM parsed WHERE source_file = 'train')
    SELECT listing_id, source_file, coalesce(cost, (SELECT median(cost) FROM training)) AS price,
           coalesce(cost = 0, false)::INTEGER AS is_free,
           coalesce(votes, (SELECT median(votes) FROM training)) AS log_rating_count,
           coalesce(years, (SELECT median(years) FROM training)) AS age_rating,
           coalesce(len(extras), 0)::INTEGER AS iap_count,
           coalesce(extra, (SELECT median(extra) FROM training)) AS iap_avg,
           coalesce(size, (SELECT median(size) FROM training)) AS size_mb,
           coalesce(len(string_split(languages, ',')), 1)::INTEGER AS lang_count,
           coalesce(span, (SELECT median(span) FROM training)) AS app_age_days,
           coalesce(length(description), 0)::INTEGER AS desc_length,
           dense_rank() OVER (ORDER BY coalesce(primary_genre, 'nan')) - 1 AS genre_code,
           dense_rank() OVER (ORDER BY coalesce(developer, 'nan')) - 1 AS developer_code
    FROM parsed"""

# DuckDB lowercases each character without context, so substitute the Greek final sigma first.
DESCRIPTION_TFIDF_SQL = rf"""
    WITH listings AS ({USABLE_LISTINGS_SQL}), counted AS (
        SELECT listing_id, source_file, term, count(*) AS occurrences
        FROM (
            SELECT *, unnest(regexp_extract_all(
                lower(regexp_replace(description, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
                '[\pL\pN_]{{2,}}')) AS term
            FROM listings
        )
        WHERE term NOT IN ('an', 'and', 'are', 'as', 'be', 'for', 'from', 'in', 'is', 'it', 'of',
                           'on', 'or', 'that', 'the', 'this', 'to', 'with', 'you', 'your')
        GROUP BY ALL
    ), vocabulary AS (
        SELECT *, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index FROM (
            SELECT term, 1 + ln((1 + (SELECT count(target) FROM listings)) / (1 + count(*))) AS idf
            FROM counted WHERE source_file = 'train'
            GROUP BY term ORDER BY sum(occurrences) DESC, term LIMIT 300
        )
    )
    SELECT listing_id, term, term_index,
           occurrences * idf / sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY listing_id))
               AS weight
    FROM counted JOIN vocabulary USING (term)"""
