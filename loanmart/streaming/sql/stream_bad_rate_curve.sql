-- uses: bad_rate_curve
SELECT * FROM bad_rate_curve
