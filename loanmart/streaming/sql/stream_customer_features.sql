-- A record that found financials has ratios.
-- uses: dated_features
SELECT * FROM dated_features WHERE debt_to_income_ratio IS NOT NULL
