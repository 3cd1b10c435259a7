-- The version-5 UUID of each archival object's uri in base 57.
WITH digests AS (
    SELECT uri, sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(uri)) AS h
    FROM archival_objects
), numbers AS (
    SELECT uri,
           (('0x' || h[1:12] || '5' || h[14:16])::UBIGINT::UHUGEINT << 64::UHUGEINT)
           + (('0x' || h[17:32])::UBIGINT::UHUGEINT % (1::UHUGEINT << 62::UHUGEINT))
           + (1::UHUGEINT << 63::UHUGEINT) AS number
    FROM digests
), places AS (
    SELECT place,
           list_reduce(list_resize([1::UHUGEINT], place + 1, 57::UHUGEINT), lambda a, b: a * b)
               AS weight
    FROM range(22) AS digits(place)
)
SELECT uri, string_agg(
    '23456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz'[
        (number // weight % 57::UHUGEINT)::INT + 1], '' ORDER BY place DESC) AS public_id
FROM numbers, places
GROUP BY uri
