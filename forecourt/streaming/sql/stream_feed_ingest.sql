-- uses: normalize_addresses
SELECT * FROM normalize_addresses
