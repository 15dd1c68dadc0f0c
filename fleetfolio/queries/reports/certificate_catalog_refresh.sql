-- uses: printed_certificates
SELECT * FROM printed_certificates WHERE suffix(file_path, '.pdf')
