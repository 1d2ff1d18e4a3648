-- needs: position_sizing
SELECT COUNT(*) FILTER (WHERE edge_sample_size >= 50 AND kelly_full > 0) AS n_proven, COUNT(*) AS n_sized
FROM position_sizing
