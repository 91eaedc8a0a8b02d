-- uses: build_features
SELECT * FROM build_features WHERE COLUMNS(*) IS NOT NULL
