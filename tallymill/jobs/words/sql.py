"""DuckDB reference queries that give the exact expected results of the text jobs."""

from tallymill.functions.sql import split_nonempty_fields

SPACE_SPLIT_TOKENS = """
    SELECT arrived_at, unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM text_lines WHERE NOT regexp_full_match(line, ' +')
"""

WORDS = f"SELECT file_name, line_id, unnest({split_nonempty_fields('line', ' ')}) AS word FROM text_lines"

WORD_COUNTS = f"""
    SELECT word, count(*) AS occurrences, '(' || word || ',' || count(*) || ')' AS out_line
    FROM ({SPACE_SPLIT_TOKENS}) GROUP BY word
"""

TOP_WORDS_PER_LANGUAGE = r"""
    WITH counts AS (
        SELECT lang, word, count(*) AS occurrences
        FROM (SELECT lang, unnest(regexp_extract_all(text, '[^ \n\r]+')) AS word FROM documents)
        GROUP BY lang, word
    )
    SELECT lang,
           (row_number() OVER (PARTITION BY lang ORDER BY occurrences DESC, word))::INT AS place,
           word, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY lang) AS share
    FROM counts QUALIFY place <= 20
"""

COLLOCATIONS = f"""
    WITH counts AS (
        SELECT first_word, second_word, count(*) AS occurrences
        FROM (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word
              FROM (SELECT {split_nonempty_fields("line", " ")} AS w FROM text_lines) WHERE len(w) > 1)
        GROUP BY first_word, second_word
    )
    SELECT first_word, second_word, occurrences,
           occurrences * sum(occurrences) OVER ()
               / sum(occurrences) OVER (PARTITION BY first_word)
               / sum(occurrences) OVER (PARTITION BY second_word) AS lift
    FROM counts QUALIFY occurrences >= 5
"""

FILE_KEYWORDS = f"""
    WITH counts AS (
        SELECT file_name, word, count(*) AS occurrences,
               count(*) OVER (PARTITION BY word) AS file_count
        FROM ({WORDS}) GROUP BY file_name, word
    ), scored AS (
        SELECT *, occurrences
            * ln((SELECT count(DISTINCT file_name) FROM text_lines) / file_count) AS score
        FROM counts
    )
    SELECT file_name,
           (row_number() OVER (
               PARTITION BY file_name ORDER BY round(score, 9) DESC, word))::INT AS place,
           word, occurrences, file_count, score
    FROM scored QUALIFY place <= 5
"""

WORD_INDEX = f"""
    SELECT word, file_name, count(*) AS occurrences, list_sort(list(DISTINCT line_id)) AS line_ids
    FROM ({WORDS}) GROUP BY word, file_name
"""
