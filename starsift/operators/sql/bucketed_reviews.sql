-- The valid reviews with their sample bucket: 32-bit Murmur3 of the id with seed 42, modulo 7.
WITH bytes AS (
    SELECT *, octet_length(encode(review_id)) AS size,
           list_transform(range(octet_length(encode(review_id))),
                          lambda i: ('0x' || substr(hex(encode(review_id)), 2 * i + 1, 2))::INT::HUGEINT) AS b
    FROM {valid_reviews}
), words AS (
    -- Little-endian words, then each remaining byte sign-extended to a word of its own.
    SELECT *, list_transform(list_concat(
               list_transform(range(size // 4),
                              lambda i: b[4 * i + 1] + b[4 * i + 2] * 256 + b[4 * i + 3] * 65536 + b[4 * i + 4] * 16777216),
               list_transform(range(size - size % 4, size),
                              lambda i: b[i + 1] + CASE WHEN b[i + 1] > 127 THEN 4294967040 ELSE 0 END)
           ), lambda w: (w * 3432918353) & 4294967295) AS scrambled
    FROM bytes
), mixed AS (
    SELECT *, xor(size::HUGEINT, list_reduce(
               list_prepend(42::HUGEINT,
                            list_transform(scrambled, lambda w: (((w << 15) | (w >> 17)) * 461845907) & 4294967295)),
               lambda h, w: (((xor(h, w) << 13) | (xor(h, w) >> 19)) * 5 + 3864292196) & 4294967295
           )) AS h0
    FROM words
), avalanched AS (
    SELECT *, (xor(h0, h0 >> 16) * 2246822507) & 4294967295 AS h1, (xor(h1, h1 >> 13) * 3266489909) & 4294967295 AS h2
    FROM mixed
)
SELECT * EXCLUDE (size, b, scrambled, h0, h1, h2),
       (((xor(xor(h2, h2 >> 16), 2147483648) - 2147483648) % 7 + 7) % 7)::INT AS bucket
FROM avalanched
