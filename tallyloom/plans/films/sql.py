"""DuckDB reference queries for the movie results, independent of the Spark implementation."""

# The fact table without its surrogate keys, which are assigned in no guaranteed order.
DATED_RATINGS_SQL = r"""
    SELECT user_id, movie_id, rating, rated_at, title, genres,
           CASE WHEN regexp_full_match(rated_at, '\d{1,10}')
                THEN make_timestamp(TRY_CAST(rated_at AS BIGINT) * 1000000)
                WHEN regexp_full_match(rated_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(rated_at, '%Y-%m-%d %H:%M:%S') END::DATE AS rating_date,
           month(rating_date)::INTEGER AS rating_month, year(rating_date)::INTEGER AS rating_year
    FROM movie_ratings JOIN movies USING (movie_id)"""

RATING_USER_DIMENSION_SQL = """
    SELECT DISTINCT user_id, dense_rank() OVER (ORDER BY user_id) AS user_key FROM movie_ratings"""

TOP_RATED_MOVIES_SQL = """
    SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id)::INTEGER AS position, *
    FROM (
        SELECT movie_id, title, count(*) AS num_ratings,
               round(avg(rating) * 100) / 100 AS avg_rating
        FROM movie_ratings JOIN movies USING (movie_id) GROUP BY ALL HAVING count(*) >= 50
    ) QUALIFY position <= 10"""

MOST_RATED_MOVIES_SQL = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INTEGER AS position,
           movie_id, title, count(*) AS num_ratings
    FROM movie_ratings JOIN movies USING (movie_id) GROUP BY movie_id, title
    QUALIFY position <= 10"""

GENRE_RATINGS_SQL = """
    SELECT genre, count(*) AS num_ratings, round(avg(rating) * 100) / 100 AS avg_rating,
           row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, genre)::INTEGER AS position
    FROM (
        SELECT rating, unnest(string_split(genres, '|')) AS genre
        FROM movie_ratings JOIN movies USING (movie_id)
    ) GROUP BY genre"""

MONTHLY_RATING_TREND_SQL = f"""
    SELECT rating_year, rating_month, count(*) AS num_ratings,
           round(avg(rating) * 100) / 100 AS avg_rating
    FROM ({DATED_RATINGS_SQL}) GROUP BY ALL"""

USER_ACTIVITY_RANK_SQL = """
    SELECT user_id, count(*) AS num_ratings, rank() OVER (ORDER BY count(*) DESC) AS user_rank
    FROM movie_ratings JOIN movies USING (movie_id) GROUP BY user_id"""
