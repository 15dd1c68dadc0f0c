-- uses: maintained_combinations
SELECT * EXCLUDE (governing) FROM maintained_combinations WHERE governing
