-- uses: iv_blocks
SELECT * FROM iv_blocks
