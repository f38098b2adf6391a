"""DuckDB SQL fragments shared across the query modules."""

from string import ascii_lowercase, ascii_uppercase

TOKEN_PATTERN = r"[A-Za-z0-9]+(?:[-.][A-Za-z0-9]+)*|[^\s\vA-Za-z0-9():]"


def digits(text: str) -> str:
    """Build SQL that casts a string of one to nine digits to INT, and anything else to null."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,9}}') THEN try_cast({text} AS INT) END"


def folded(text: str) -> str:
    """Build SQL that uppercases only the ASCII letters of a string."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def epoch_to_timestamp(epoch: str) -> str:
    """Build SQL that converts Unix epoch seconds to a timestamp."""
    return f"make_timestamp(round({epoch} * 1e6)::BIGINT)"


def hundredths(numerator: str, denominator: str) -> str:
    """Build SQL for the exact ratio of two integers in hundredths, rounded half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    magnitude = f"((200 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(sign({dividend}) * sign({divisor}) * {magnitude})"


def relative_change(current: str, previous: str) -> str:
    """Build SQL for the relative change between two integers, rounded to two decimal places."""
    return f"{hundredths(f'({current}) - ({previous})', previous)}::DOUBLE / 100"


LOCAL_TIME = f"({epoch_to_timestamp('created_epoch')} - INTERVAL 8 HOUR)"

VALID_DELIVERIES = "(SELECT * FROM forum_comments WHERE full_name IS NOT NULL AND comment_body IS NOT NULL)"

FIRST_DELIVERIES = """(
    SELECT * FROM forum_comments WHERE comment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY arrival_seq) = 1
)"""

RECORDS = f"""(
    SELECT c.arrival_seq, c.parent_id, c.full_name, c.comment_id,
           substr(c.comment_body, 1, 1000) AS comment_body, c.comment_author, c.comment_likes,
           c.comment_ups, c.comment_downs, c.comment_score,
           {epoch_to_timestamp("c.created_epoch")} - INTERVAL 8 HOUR AS created_utc,
           'https://forum.example' || c.comment_permalink AS comment_permalink, c.link_title,
           p.comment_id AS submission_id, substr(p.comment_body, 1, 1000) AS submission_body,
           'https://forum.example' || p.comment_permalink AS submission_permalink,
           p.comment_ups AS submission_ups, p.comment_downs AS submission_downs,
           p.comment_likes AS submission_likes, 'comment' AS post_type
    FROM {VALID_DELIVERIES} c LEFT JOIN (
        SELECT * FROM {VALID_DELIVERIES}
        QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY arrival_seq) = 1
    ) p ON p.comment_id = c.parent_id
)"""


def find_tickers_sql(relation: str, text: str) -> str:
    """Build SQL with one row per input row and ticker, adding `ticker`, `occurrences` and `action`."""
    return f"""(
        WITH texts AS MATERIALIZED (
            SELECT *, row_number() OVER () AS text_no, {text} AS whole_text,
                   regexp_extract_all({text}, '{TOKEN_PATTERN}') AS words
            FROM {relation}
        ), firsts AS (
            SELECT text_no, min(place) AS place, count(*)::INT AS occurrences
            FROM (SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
                  FROM texts)
            GROUP BY text_no, {folded("word")}
        ), tested AS (
            SELECT *, words[place] AS ticker FROM texts JOIN firsts USING (text_no)
        ), named AS (
            SELECT *, lower(concat_ws(' ', words[place + 1],
                                      CASE WHEN place > 1 THEN words[place - 1] END,
                                      CASE WHEN place > 2 THEN words[place - 2] END)) AS near
            FROM tested
            WHERE CASE WHEN ticker = 'RH'
                THEN regexp_matches(lower(whole_text), '[$¢]|restoration hardware')
                ELSE ticker IN (SELECT symbol FROM ticker_listings)
                     AND ticker NOT IN (SELECT word FROM word_lists WHERE list_name = 'non_noun')
            END
        )
        SELECT * EXCLUDE (text_no, whole_text, words, place, near),
               CASE WHEN near LIKE '%put%' THEN 'put' WHEN near LIKE '%call%' THEN 'call'
                    WHEN near LIKE '%pump%' THEN 'pump' WHEN near LIKE '%dump%' THEN 'dump'
               END AS action
        FROM named
    )"""


MENTIONS = find_tickers_sql(RECORDS, "concat_ws(' ', submission_body, comment_body)")


def action_sums(amount: str) -> str:
    """Build SQL for the four action counts, each summing `amount` over that action's mentions."""
    return ", ".join(
        f"coalesce(sum({amount}) FILTER (action = '{action}'), 0)::BIGINT AS {action}_count"
        for action in ("put", "call", "pump", "dump")
    )


TYPED_ROLLUP = f"""(
    SELECT CASE WHEN regexp_matches(stock_match_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_cast(substr(stock_match_date, 1, 10) AS DATE) END AS day,
           ticker, {digits("r.post_count")} AS post_count,
           {digits("r.author_count")} AS author_count,
           put_count, call_count, pump_count, dump_count,
           r.post_count AS post_text, r.author_count AS author_text,
           avg_sentiment_score AS score_text
    FROM mention_rollup r
)"""

VALID_ROLLUP = (
    f"(SELECT * FROM {TYPED_ROLLUP} WHERE day IS NOT NULL AND ticker IS NOT NULL)"
)

VALID_MENTIONS = """(
    SELECT *, created_utc::DATE AS day FROM stored_mentions
    WHERE ticker IS NOT NULL AND comment_id IS NOT NULL AND created_utc IS NOT NULL
)"""


def not_in_word_list(column: str, list_name: str) -> str:
    """Build a SQL predicate that excludes values in a manually maintained word list."""
    return (
        f"{column} NOT IN (SELECT word FROM word_lists WHERE list_name = '{list_name}')"
    )
