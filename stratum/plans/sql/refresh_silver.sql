-- uses: cleaned_quotes
SELECT * FROM cleaned_quotes
