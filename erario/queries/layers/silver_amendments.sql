-- uses: amendments
SELECT * EXCLUDE (seq) FROM amendments
