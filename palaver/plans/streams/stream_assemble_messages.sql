-- uses: assemble_messages
SELECT * FROM assemble_messages
