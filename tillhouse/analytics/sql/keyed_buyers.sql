SELECT DISTINCT
  regexp_replace(
    sha256(unhex(concat_ws('FF',
      hex('buyer_key'), coalesce(hex(customer_name), 'FE'), coalesce(hex(email), 'FE')))),
    '^(.{8}).(.{4})..(.{3})..(.{3}).(.{12}).*', '\1-\2-8\3-8\4-\5') AS buyer_key,
  customer_name, email
FROM valid_sales
