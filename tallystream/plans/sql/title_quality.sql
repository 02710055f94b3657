-- Missing, empty, padded, overlong and shared titles (shared after NFC, trimming and case folding, ß to ss).
WITH named AS (
  SELECT movie_id, movie_name,
         replace(lower(nfc_normalize(regexp_replace(movie_name,
           '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'))), 'ß', 'ss') AS norm
  FROM titles
), shared AS (
  SELECT norm FROM named WHERE norm IS NOT NULL GROUP BY norm HAVING count(DISTINCT movie_id) > 1
), issues AS (
  SELECT movie_id, 'null_name' AS issue, movie_name FROM named WHERE movie_name IS NULL
  UNION ALL SELECT movie_id, 'empty_name', movie_name FROM named
    WHERE regexp_full_match(movie_name, '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]*')
  UNION ALL SELECT movie_id, 'padded', movie_name FROM named
    WHERE regexp_matches(movie_name, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]$')
  UNION ALL SELECT movie_id, 'long_name', movie_name FROM named WHERE length(movie_name) > 200
  UNION ALL SELECT movie_id, 'shared_name', movie_name FROM named WHERE norm IN (SELECT norm FROM shared)
)
SELECT * FROM issues
