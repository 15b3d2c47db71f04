-- The age that a002 spells. Zeros are put before the digits, so that ".5" has a whole part.
CASE WHEN regexp_full_match(a002, '[\s\v]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\s\v]*')
     THEN TRY_CAST(regexp_replace(a002, '(?s)^[\s\v]*([+-]?)([0-9]*).*', '\10\2') AS INTEGER)
END
