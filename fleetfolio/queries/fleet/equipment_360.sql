-- uses: asset_combinations
SELECT * EXCLUDE (governing) FROM asset_combinations
