SELECT * FROM parcel_sales
