-- uses: arrivals
SELECT conv_id, seq, ts, kind, sub_kind, preview FROM arrivals WHERE kind != 'user'
