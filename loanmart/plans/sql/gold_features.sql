-- uses: dated_features
SELECT * EXCLUDE (snapshot_date) FROM dated_features
