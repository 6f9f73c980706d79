WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST) AS place
    FROM conversations
), whole AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place) AS lines,
           coalesce(string_agg(said, '' ORDER BY place) FILTER (speaker = 'assistant'), '') AS learned,
           sum(length(
               '<|im_start|>' || replace(replace(replace(speaker, '&', '&amp;'), '<|', '&lt;|'), chr(10), '&#10;') || chr(10)
               || replace(replace(said, '&', '&amp;'), '<|', '&lt;|') || '<|im_end|>' || chr(10)
           )) AS formatted_chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(learned) AS loss_chars, sha256(learned) AS loss_sha256,
       CAST(formatted_chars AS BIGINT) AS formatted_chars
FROM whole
