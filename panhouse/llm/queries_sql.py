"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
    windows AS (
        SELECT item_id::VARCHAR AS item, size, unnest(list_transform(range(len(words) - size + 1),
            lambda i: array_to_string(words[i + 1 : i + size], ' '))) AS gram
        FROM items WHERE size > 0),
    placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
    onward AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
        FROM placed),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + size)) AS hit
        FROM (
            SELECT doc_id, place, array_to_string(ahead[:size], ' ') AS gram
            FROM onward, (SELECT DISTINCT size FROM windows))
        JOIN windows USING (gram))
    SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, sha256(payload) AS payload_digest,
        if(original < page_id, 'revisit', 'response') AS record_type,
        nullif(original, page_id) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
            if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload), NULL) AS original
        FROM pages)"""
