-- uses: audited
SELECT * FROM audited
